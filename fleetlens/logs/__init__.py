"""Parse structured data from free-text error logs and monitoring procedure findings."""
