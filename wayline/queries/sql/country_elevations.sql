SELECT dem FROM places WHERE country_code = 'FI' AND dem IS NOT NULL
