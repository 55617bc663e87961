-- The economy dimension's id, name and income level.
SELECT id, name, incomeLevel FROM economies
