-- uses: monthly_totals
SELECT *, if(amount < 0, '-', '') || if(abs(amount) >= 100000, '#####.##', ltrim(abs(amount)::VARCHAR, '0'))
    AS amount_text
FROM monthly_totals
