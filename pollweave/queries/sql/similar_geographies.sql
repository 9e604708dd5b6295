SELECT geography, (row_number() OVER (PARTITION BY geography ORDER BY distance, neighbour))::INT AS position,
       neighbour, distance
FROM (
    SELECT x.geography, y.geography AS neighbour, list_distance(x.profile, y.profile) AS distance
    FROM voting_profiles x JOIN voting_profiles y ON x.geography <> y.geography
)
QUALIFY position <= 5
