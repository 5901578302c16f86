select distinct md5(trim(upper(Country), ' ') || trim(upper(State), ' ')) as location_id, trim(upper(State), ' ') as state, trim(upper(Country), ' ') as country
from temperature_readings
