SELECT id, full_name AS title FROM staff WHERE staff_type = 'Doctor' QUALIFY rank() OVER (ORDER BY id) <= 20
