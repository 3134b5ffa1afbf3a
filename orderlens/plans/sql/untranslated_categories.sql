-- Category names with no exact translation, with product counts.
SELECT product_category_name, CAST(count(*) AS BIGINT) AS product_count FROM products
WHERE product_category_name IS NOT NULL
  AND product_category_name NOT IN (SELECT product_category_name FROM category_translation)
GROUP BY product_category_name
