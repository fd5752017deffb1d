SELECT * FROM {hotels}
