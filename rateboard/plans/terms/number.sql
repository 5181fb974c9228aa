-- The column amount as a number, or null.
CASE WHEN regexp_full_match(amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,3})? *')
     THEN TRY_CAST(trim(amount) AS DECIMAL(20, 6)) END
