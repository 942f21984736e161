SELECT * FROM modificar_mediador WHERE contains(positionname, '-0') AND businessunit IN ('Spain', 'Portugal')
