"""Access control reports: logins, database users, roles and permissions."""
