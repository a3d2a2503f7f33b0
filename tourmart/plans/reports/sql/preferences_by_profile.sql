SELECT genero, estadoCivil, intereses, count(*) AS total FROM searches GROUP BY ALL
