WITH hourly AS (
    SELECT $place_key AS place, floor(epoch / 3600)::BIGINT * 3600 AS hour_epoch, max(current_temp_c) AS temp_c
    FROM $identified WHERE isfinite(current_temp_c) GROUP BY ALL
), readings AS (
    SELECT location_id, hourly.* FROM poll_locations JOIN hourly ON place = $place_key
)
SELECT own.location_id, own.hour_epoch, own.temp_c, count(*) AS neighbour_count,
       median(other.temp_c) AS neighbour_median_c
FROM $location_pairs AS pair
JOIN readings AS own ON own.location_id = pair.location_id
JOIN readings AS other ON other.location_id = pair.other_id AND other.hour_epoch = own.hour_epoch
WHERE km <= 25 AND own.place <> other.place
GROUP BY 1, 2, 3 HAVING neighbour_count >= 3 AND abs(own.temp_c - neighbour_median_c) > 10
