-- uses: expand_calendar
SELECT expand_calendar.* FROM expand_calendar JOIN schedule_rules USING (rule_id)
WHERE day_is_list IS NOT TRUE AND list_contains(dows, isodow(xtn_date) - 1)
