-- Products with an English category (else original, else 'uncategorized'), weight and volume.
SELECT p.product_id,
    coalesce(t.product_category_name_english, p.product_category_name, 'uncategorized') AS product_category_name_english,
    p.product_weight_g,
    p.product_length_cm * p.product_height_cm * p.product_width_cm AS product_volume_cm3
FROM products p LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
