WITH used AS (
    SELECT lower(trim(state, ' ')) AS geography, *
    FROM (SELECT DISTINCT * FROM election_results)
    WHERE party IN ('DEM', 'REP') AND votes >= 0 AND geography <> ''
), gaps AS (
    SELECT election_year, geography,
           coalesce(sum(votes) FILTER (party = 'DEM'), 0)::BIGINT AS dem_votes,
           coalesce(sum(votes) FILTER (party = 'REP'), 0)::BIGINT AS gop_votes,
           100 * dem_votes / nullif(dem_votes + gop_votes, 0) AS dem_share,
           100 * gop_votes / nullif(dem_votes + gop_votes, 0) AS gop_share,
           dem_share - gop_share AS gap
    FROM (SELECT * FROM used UNION ALL SELECT * REPLACE ('National' AS geography) FROM used WHERE NOT is_district)
    GROUP BY election_year, geography
)
SELECT *, gap - max(gap) FILTER (geography = 'National') OVER (PARTITION BY election_year) AS lean FROM gaps
