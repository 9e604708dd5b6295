WITH usable AS (
    SELECT lower(trim(state, ' ')) AS geography, election_year,
           CASE WHEN isfinite(ewma_lean) THEN ewma_lean END AS ewma_lean,
           state_lean_factor_dem AS dem_factor, state_lean_factor_gop AS gop_factor
    FROM state_leans
    WHERE geography <> '' AND isfinite(dem_factor) AND isfinite(gop_factor)
)
SELECT *, count(*) OVER (PARTITION BY geography) AS source_rows,
       coalesce(abs(dem_factor - (1 + ewma_lean / 100)) <= 1e-6
                AND abs(gop_factor - (1 - ewma_lean / 100)) <= 1e-6, false) AS consistent
FROM usable
QUALIFY row_number() OVER (
    PARTITION BY geography
    ORDER BY election_year DESC NULLS LAST, dem_factor DESC, gop_factor DESC, ewma_lean DESC NULLS LAST) = 1
