SELECT * FROM {delivered_lookups}
