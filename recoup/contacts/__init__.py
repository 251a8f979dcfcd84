"""Cost, effectiveness and compliance analysis of the contact log.

The log contains duplicate rows and can be heavily skewed by a single loan stuck in a retry loop. Every job
counts each attempt once and avoids processing all attempts for a hot key in a single task.
"""
