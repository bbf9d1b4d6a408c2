SELECT postal_code, city, state, latitude, longitude FROM postal
