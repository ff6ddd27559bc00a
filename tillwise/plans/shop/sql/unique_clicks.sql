SELECT DISTINCT * FROM click_stream
