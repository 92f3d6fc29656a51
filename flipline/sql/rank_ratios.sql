-- Department and rank ratio from the first rank slot whose category maps to a department.
WITH dmap(catid, dept) AS (VALUES
  ('art_and_craft_supply_display_on_website', 'Arts, Crafts & Sewing'),
  ('automotive_display_on_website', 'Automotive Parts & Accessories'),
  ('baby_product_display_on_website', 'Baby'),
  ('beauty_display_on_website', 'Beauty & Personal Care'),
  ('book_display_on_website', 'Books'),
  ('collectibles_display_on_website', 'Collectibles & Fine Art'),
  ('dvd_display_on_website', 'Movies & TV'),
  ('fashion_display_on_website', 'Clothing, Shoes & Jewelry'),
  ('grocery_display_on_website', 'Grocery & Gourmet Food'),
  ('health_and_beauty_display_on_website', 'Health, Household & Baby Care'),
  ('home_garden_display_on_website', 'Home & Kitchen'),
  ('home_improvement_display_on_website', 'Tools & Home Improvement'),
  ('lawn_and_garden_display_on_website', 'Patio, Lawn & Garden'),
  ('luggage_display_on_website', 'Luggage & Travel Gear'),
  ('major_appliances_display_on_website', 'Appliances'),
  ('music_display_on_website', 'CDs & Vinyl'),
  ('musical_instruments_display_on_website', 'Musical Instruments'),
  ('office_product_display_on_website', 'Office Products'),
  ('pantry_display_on_website', 'Prime Pantry'),
  ('pet_products_display_on_website', 'Pet Supplies'),
  ('photo_display_on_website', 'Camera & Photo'),
  ('software_display_on_website', 'Software'),
  ('sports_display_on_website', 'Sports & Outdoors'),
  ('toy_display_on_website', 'Toys & Games'),
  ('video_games_display_on_website', 'Video Games'),
  ('wireless_display_on_website', 'Cell Phones & Accessories')
), slots AS (
  SELECT l.asin, l.catid1, l.dept AS old_dept, l.salesrank AS old_ratio,
         CASE WHEN m1.dept IS NOT NULL THEN m1.dept WHEN m2.dept IS NOT NULL THEN m2.dept
              WHEN m3.dept IS NOT NULL THEN m3.dept ELSE m4.dept END AS dept,
         CASE WHEN m1.dept IS NOT NULL THEN l.salesrank1 WHEN m2.dept IS NOT NULL THEN l.salesrank2
              WHEN m3.dept IS NOT NULL THEN l.salesrank3 WHEN m4.dept IS NOT NULL THEN l.salesrank4 END AS rnk
  FROM listings l
  LEFT JOIN dmap m1 ON l.catid1 = m1.catid LEFT JOIN dmap m2 ON l.catid2 = m2.catid
  LEFT JOIN dmap m3 ON l.catid3 = m3.catid LEFT JOIN dmap m4 ON l.catid4 = m4.catid
)
SELECT s.asin,
       CASE WHEN s.catid1 IS NULL THEN s.old_dept ELSE s.dept END AS dept,
       CASE WHEN s.catid1 IS NULL THEN s.old_ratio
            WHEN d.num_products IS NULL OR d.num_products = 0 THEN NULL
            ELSE CAST(s.rnk AS DOUBLE) / CAST(d.num_products AS DOUBLE) END AS salesrank
FROM slots s LEFT JOIN departments d ON s.dept = d.dept_name
