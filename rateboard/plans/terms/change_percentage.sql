-- The distance from prev_price to marked in percent, rounded exactly by way of whole millionths.
CASE WHEN marked IS NULL OR coalesce(prev_price, 0) = 0 THEN 0
     ELSE sign(prev_price)
          * (((abs(marked - prev_price) * 1000000)::HUGEINT * 20000
              + (abs(prev_price) * 1000000)::HUGEINT) // (abs(prev_price) * 2000000)::HUGEINT)
END::DECIMAL(25, 0) * 0.01
