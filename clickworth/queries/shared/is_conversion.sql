-- Whether the column event_name is a standard conversion.
event_name IN ('form_submit', 'generate_lead', 'purchase')
