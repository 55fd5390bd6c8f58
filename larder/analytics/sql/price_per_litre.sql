-- uses: sized_products
WITH packs AS (
    SELECT DISTINCT upc, sub_category, product_size, litres
    FROM sized_products
    WHERE line_id IS NULL AND sub_category IS NOT NULL AND unit <> 'CT' AND litres > 0
), paid AS (
    SELECT
        upc, sub_category, product_size, litres, sum(units)::BIGINT AS units, sum(spend) AS spend,
        sum(spend)::DOUBLE / (sum(units) * litres) AS price_per_litre
    FROM packs JOIN fact_history USING (upc)
    WHERE units > 0 AND spend > 0
    GROUP BY upc, sub_category, product_size, litres
)
SELECT *, price_per_litre / median(price_per_litre) OVER (PARTITION BY sub_category) AS relative_price
FROM paid
