-- The default account rewrites, as an expression over `account`.
CASE WHEN contains(account, 'Expenses:Insurance') THEN 'Expenses:Insurance'
     WHEN contains(account, 'Expenses:Taxes') THEN 'Expenses:Taxes'
     WHEN contains(account, 'Expenses:Hous') THEN 'Expenses:Housing'
     WHEN contains(account, 'Income') AND NOT contains(account, 'Salary') THEN 'Income:Other'
     WHEN contains(account, 'Expenses:Food') AND NOT contains(account, 'Groceries') THEN 'Expenses:Food:Out'
     ELSE account END
