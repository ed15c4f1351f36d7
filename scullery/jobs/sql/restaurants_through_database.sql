FROM stored_restaurants
