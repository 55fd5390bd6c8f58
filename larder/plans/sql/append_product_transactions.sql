-- uses: join_fact_dimension
SELECT * FROM join_fact_dimension WHERE execution_date = DATE '2021-03-03'
