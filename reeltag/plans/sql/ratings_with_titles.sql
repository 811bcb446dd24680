-- Log rows of known items with the movie title.
SELECT r.user_id, r.item_id, r.rating, r.ts, m.title FROM ratings r JOIN movies m ON r.item_id = m.item_id
