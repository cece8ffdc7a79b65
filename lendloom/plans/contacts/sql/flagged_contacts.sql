-- uses: unified_contact_log
SELECT *, activity_type = 'Push_Notification' AS is_push,
    NOT is_push AND status IN ('PAYMENT PLAN', 'PTP - Reminder') AS promised,
    promised OR if(
        is_push, status = 'READ',
        status IN ('Left Message', 'Call Back', 'UNDER NEGOTIATION', 'Voice Mail', 'WPC')
    ) AS was_answered,
    -- Results that do not show the number to be active.
    is_push OR lower(trim(status, ' ')) NOT IN (
        'broken promise', 'claim', 'agent error', 'abort', 'pickup', 'reassign', 'skip trace', 'duplicate',
        'scbr', 'invalid', 'auto busy', 'ec - busy call', 'ec - no answer'
    ) AS is_active
FROM unified_contact_log
