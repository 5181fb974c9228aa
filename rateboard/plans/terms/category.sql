CASE WHEN ends_with(code, 'IRR') THEN 'assets'
     WHEN ends_with(code, 'AYAR') THEN 'gold'
     ELSE 'parity' END
