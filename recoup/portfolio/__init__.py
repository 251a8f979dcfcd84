"""The loan portfolio: borrower profiles, offers, change history and health checks."""
