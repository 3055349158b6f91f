SELECT * FROM (VALUES
    ('1', 'Démocratie et citoyenneté'),
    ('2', 'Transition écologique'),
    ('3', 'Fiscalité et dépenses publiques'),
    ('4', 'Organisation de l''État et des services publics')
) AS listed (theme, theme_label)
