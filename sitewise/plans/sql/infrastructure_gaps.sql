-- Counties with an infrastructure score below 50.
-- with: clean_pos, customer_value, dim_county
SELECT county_id, county_name, infrastructure_score, road_infrastructure_score, internet_penetration,
       public_transport_score
FROM dim_county WHERE infrastructure_score < 50
