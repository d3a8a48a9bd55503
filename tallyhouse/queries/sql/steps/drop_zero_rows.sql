-- uses: balance_sheet
SELECT * FROM balance_sheet WHERE account <> 'Total'
