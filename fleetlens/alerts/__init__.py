"""Monitoring checks, alert rules and alert generation.

This package does not send notifications. It writes alerts to outbox tables for a mailer or webhook
to consume.
"""

CHECK_KEY = ["server_id", "check_id"]
BINDING_KEY = [*CHECK_KEY, "action_id"]
