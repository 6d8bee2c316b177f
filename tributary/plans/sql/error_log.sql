-- Failed events, once each.
SELECT DISTINCT event_id, run_id, batch_id, step, error_message, stack_trace, event_time AS created_at
FROM run_events WHERE status = 'failed'
