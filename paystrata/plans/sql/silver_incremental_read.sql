{{new_bronze}}
