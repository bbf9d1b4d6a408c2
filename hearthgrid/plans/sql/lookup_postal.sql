SELECT * FROM postal WHERE postal_code = (SELECT postal_code FROM busiest_postal)
