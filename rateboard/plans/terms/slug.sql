CASE WHEN ends_with(code, 'IRR') THEN lower(left(code, -3)) END
