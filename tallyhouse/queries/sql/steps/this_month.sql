-- uses: requested_months
SELECT * FROM requested_months
