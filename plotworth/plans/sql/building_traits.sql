SELECT batiment_groupe_id, code_iris, s_geom_groupe,
    coalesce(ffo_bat_annee_construction, dpe_mix_arrete_annee_construction_dpe) AS construction_year,
    coalesce(7 - list_position(['A', 'B', 'C', 'D', 'E', 'F', 'G'], dpe_mix_arrete_classe_bilan_dpe), 3)
        AS energy_score,
    coalesce(contains(usage_principal_bdnb_open, 'individuel'), false)::INT AS is_house
FROM building_groups
