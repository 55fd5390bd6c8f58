-- uses: join_fact_dimension
SELECT * FROM join_fact_dimension
