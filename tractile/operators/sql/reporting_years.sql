SELECT range::INT AS filing_year FROM range(2016, 2024)
