SELECT *, code[:-4] AS base, code[-3:] AS counter FROM $priced_quotes
WHERE regexp_full_match(code, '[A-Z]{6,}') AND NOT ends_with(code, 'AYAR')
