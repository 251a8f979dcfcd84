SELECT * FROM applications WHERE false
