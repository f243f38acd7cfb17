-- Every warehouse constraint with its kind and violation count.
select table_name, 'not_null' as kind, constraint_name, violations from oracle_check_not_null
union all
select table_name, 'primary_key' as kind, constraint_name, violations from oracle_check_primary_keys
union all
select table_name, 'foreign_key' as kind, constraint_name, violations from oracle_check_foreign_keys
union all
select table_name, 'check' as kind, constraint_name, violations from oracle_check_rules
