SELECT * FROM gold_input
