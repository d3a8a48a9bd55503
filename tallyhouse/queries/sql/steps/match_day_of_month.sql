-- uses: expand_calendar
SELECT expand_calendar.* FROM expand_calendar JOIN schedule_rules USING (rule_id)
WHERE list_contains(month_days, day(xtn_date))
