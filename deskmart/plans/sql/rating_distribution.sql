SELECT m.source_id, customer_type_id, customer_type_name, count(*) AS interactions,
       count(*) FILTER (customer_rating = 1) AS rating_1,
       count(*) FILTER (customer_rating = 2) AS rating_2,
       count(*) FILTER (customer_rating = 3) AS rating_3,
       count(*) FILTER (customer_rating = 4) AS rating_4,
       count(*) FILTER (customer_rating = 5) AS rating_5,
       count(*) FILTER ((customer_rating BETWEEN 1 AND 5) IS NOT TRUE) AS unrated,
       (count(*) - unrated) / count(*) AS response_rate,
       (rating_4 + rating_5) / nullif(count(*) - unrated, 0) AS satisfied_rate
FROM interactions m
LEFT JOIN customer_types USING (customer_type_id)
GROUP BY m.source_id, customer_type_id, customer_type_name
