SELECT geography, k.ewma_lean AS kept_lean, d.ewma_lean AS derived_lean, derived_lean - kept_lean AS drift,
       sign(kept_lean) * sign(derived_lean) = -1 AS changes_side
FROM scan_leans k FULL JOIN partisan_leans d USING (geography)
