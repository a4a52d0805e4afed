"""Generate maintenance statements from report findings for an administrator to review and run."""
