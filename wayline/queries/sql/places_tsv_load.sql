SELECT place_name, country_code, dem FROM {delivered_places}
