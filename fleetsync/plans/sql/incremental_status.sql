SELECT n.* FROM newest n WHERE n.service_id IN (SELECT id FROM services)
