SELECT * FROM (VALUES
    (1, 'Janvier', 'Jan'), (2, 'Février', 'Fév'), (3, 'Mars', 'Mar'), (4, 'Avril', 'Avr'),
    (5, 'Mai', 'Mai'), (6, 'Juin', 'Jun'), (7, 'Juillet', 'Jul'), (8, 'Août', 'Aoû'),
    (9, 'Septembre', 'Sep'), (10, 'Octobre', 'Oct'), (11, 'Novembre', 'Nov'),
    (12, 'Décembre', 'Déc')
) names(month, month_name, month_label)
