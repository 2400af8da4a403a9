SELECT *, {{missed_flags}} FROM (SELECT *, {{rule_flags}} FROM ({{deduplicated_bronze}})) WINDOW gate AS ()
