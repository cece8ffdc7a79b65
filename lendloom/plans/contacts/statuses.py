"""Call vendor status groupings. Matching is case- and whitespace-sensitive unless stated otherwise."""

from pyspark.sql import Column

from lendloom.functions.labels import map_to_category

# Call statuses by outcome category; unlisted statuses map to 'other'.
STATUS_CLASSES = {
    "commitment_payment": (
        "PAID",
        "PTP",
        "PTP - Reminder",
        "PAYMENT PLAN",
        "RENCANA PEMBAYARAN",
        "Request for payment plan",
        "Plan Approved",
        "Broken Promise",
    ),
    "unsuccessful_call": (
        "No Answer",
        "EC - No answer",
        "No Answer AutoDial",
        "Busy Auto",
        "Auto Busy",
        "EC - Busy call",
        "Busy",
        "Call Rejected",
        "Voice Mail",
        "Voice Message Prompt",
        "Dropped",
        "DROP CALL",
        "Outbound Local Channel Res Error",
        "Outbound Pre-Routing Drop",
        "ABORT",
        "SCBR",
    ),
    "successful_no_commit": (
        "Call Back",
        "Left Message",
        "UNDER NEGOTIATION",
        "RTP",
        "WPC",
        "Pickup",
    ),
    "data_info": ("invalid", "Resign / Moved", "Skip Trace", "Duplicate", "Claim"),
    "workflow": ("NEW", "TRANSFER", "REASSIGN", "ACTIVATE", "Agent Error"),
    "alt_channel": ("WA - Sent", "WA - Read"),
    "complaint": ("Complaint - Behavior", "Complaint - Vulnerable"),
}

# Statuses that reports count as separate metrics.
NO_ANSWER = "No Answer"
PICKUP = "Pickup"
MESSAGE_READ = "WA - Read"
UNANSWERED = ("No Answer", "EC - No answer", "No Answer AutoDial")
MESSAGES = STATUS_CLASSES["alt_channel"]
SUCCESSFUL_CONTACT = ("PAYMENT PLAN", "Pickup", "UNDER NEGOTIATION")

# Statuses behind the daily monitor's promise-to-pay and answered-call counts.
PROMISE_TO_PAY = ("PAYMENT PLAN", "PTP - Reminder")
ANSWERED = (
    *PROMISE_TO_PAY,
    "Left Message",
    "Call Back",
    "UNDER NEGOTIATION",
    "Voice Mail",
    "WPC",
)

# Lowercased statuses excluded from the daily monitor's count of calls to active numbers.
INACTIVE_NUMBER = (
    "broken promise",
    "claim",
    "agent error",
    "abort",
    "pickup",
    "reassign",
    "skip trace",
    "duplicate",
    "scbr",
    "invalid",
    "auto busy",
    "ec - busy call",
    "ec - no answer",
)


def classify_status() -> Column:
    return map_to_category("status", STATUS_CLASSES, "other")
