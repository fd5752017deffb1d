SELECT count(*) AS hotels
FROM {hotels}
WHERE 12742 * asin(least(1, sqrt(
    sin(radians(latitude - 37.80626) / 2) ** 2 + cos(radians(latitude))
    * cos(radians(37.80626)) * sin(radians(longitude + 122.41628) / 2) ** 2))) <= 10
