-- Outcome class of each call result.
WITH classes (status_category, statuses) AS (VALUES
    ('commitment_payment', ['PAID', 'PTP', 'PTP - Reminder', 'PAYMENT PLAN', 'RENCANA PEMBAYARAN',
        'Request for payment plan', 'Plan Approved', 'Broken Promise']),
    ('unsuccessful_call', ['No Answer', 'EC - No answer', 'No Answer AutoDial', 'Busy Auto', 'Auto Busy',
        'EC - Busy call', 'Busy', 'Call Rejected', 'Voice Mail', 'Voice Message Prompt', 'Dropped',
        'DROP CALL', 'Outbound Local Channel Res Error', 'Outbound Pre-Routing Drop', 'ABORT', 'SCBR']),
    ('successful_no_commit', ['Call Back', 'Left Message', 'UNDER NEGOTIATION', 'RTP', 'WPC', 'Pickup']),
    ('data_info', ['invalid', 'Resign / Moved', 'Skip Trace', 'Duplicate', 'Claim']),
    ('workflow', ['NEW', 'TRANSFER', 'REASSIGN', 'ACTIVATE', 'Agent Error']),
    ('alt_channel', ['WA - Sent', 'WA - Read']),
    ('complaint', ['Complaint - Behavior', 'Complaint - Vulnerable'])
)
SELECT status, coalesce(status_category, 'other') AS status_category, calls
FROM (SELECT status, count(*) AS calls FROM collection_calls GROUP BY ALL)
LEFT JOIN classes ON list_contains(statuses, status)
