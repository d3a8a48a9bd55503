SELECT month::DATE AS report_month
FROM generate_series(DATE '2008-01-01', DATE '2011-07-01', INTERVAL 1 MONTH) AS months(month)
