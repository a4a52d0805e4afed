"""Job agent reports: scheduled jobs, run history and mail delivery."""
