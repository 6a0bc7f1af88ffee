WITH lists AS (
    SELECT order_id,
           [trim(piece, ' ') FOR piece IN regexp_split_to_array(coalesce(promo_codes, ''), '[;,|]')
            IF trim(piece, ' ') <> ''] AS codes
    FROM shop_orders
)
SELECT order_id, generate_subscripts(codes, 1)::INT AS code_no, unnest(codes) AS code FROM lists
UNION ALL
SELECT order_id, 0, NULL FROM lists WHERE len(codes) = 0
