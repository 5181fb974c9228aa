-- The change from prev_price to price, rounded exactly by way of whole millionths.
CASE WHEN price IS NULL OR prev_price = 0 THEN NULL
     WHEN prev_price IS NULL THEN 0
     ELSE sign(price - prev_price) * sign(prev_price)
          * ((abs(price - prev_price) * 200000000 + abs(prev_price) * 1000000)::HUGEINT
             // (abs(prev_price) * 2000000)::HUGEINT)
END::DECIMAL(25, 0) * 0.01
