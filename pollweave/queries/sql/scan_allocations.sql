SELECT *, count(*) OVER (PARTITION BY geography) AS source_rows
FROM (SELECT lower(trim(state_name, ' ')) AS geography, state_abbv, ec FROM allocations)
WHERE geography <> '' AND ec >= 0
QUALIFY row_number() OVER (PARTITION BY geography ORDER BY ec DESC, state_abbv NULLS LAST) = 1
