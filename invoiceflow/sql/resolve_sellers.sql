-- Seller per till: the lowest live company listing it, with party values preferred.
with tc as (
    select t.till_id, min(t.company_id) as company_id
    from (select company_id, unnest(till_ids) as till_id from companies where not is_deleted) t
    where t.till_id is not null group by t.till_id)
select tc.till_id, c.company_id, c.party_id,
       coalesce(p.name1, c.name1) as name1, coalesce(p.name2, c.name2) as name2, c.name3,
       coalesce(p.city, c.city) as city, coalesce(p.street, c.street) as street,
       p.house_no, p.postcode, p.email, coalesce(p.phone, c.phone) as phone, p.regon,
       replace(replace(coalesce(p.tax_id, c.tax_id), ' ', ''), '-', '') as tax_id,
       coalesce(p.eu_tax_id, c.eu_tax_id) as eu_tax_id,
       replace(replace(case when trim(coalesce(c.account, '')) <> '' then c.account else p.account end, ' ', ''), '-', '') as account,
       coalesce(p.country_code, 'PL') as country_code, c.footer, c.issue_place
from tc join companies c on c.company_id = tc.company_id
left join parties p on p.party_id = c.party_id
