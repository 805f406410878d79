SELECT location_id, row_number() OVER (PARTITION BY location_id ORDER BY km, other_id)::INT AS neighbour_rank,
       other_id AS neighbour_id, km AS distance_km
FROM $location_pairs WHERE km <= 50
QUALIFY neighbour_rank <= 3
