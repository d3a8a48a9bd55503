SELECT rule_id, day::DATE AS xtn_date, book_id
FROM schedule_rules JOIN generate_series(DATE '2008-01-01', DATE '2011-07-07', INTERVAL 1 DAY) AS days(day)
    ON day::DATE BETWEEN coalesce(start_date, DATE '2008-01-01') AND coalesce(end_date, DATE '2011-07-07')
