SELECT camis, to_json(struct_pack(camis, dba, boro, building, street, zipcode, phone, cuisine_description))::VARCHAR AS document
FROM stored_restaurants
