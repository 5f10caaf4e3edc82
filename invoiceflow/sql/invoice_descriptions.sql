-- Up to twelve distinct non-blank key/value pairs per document, DocumentId first.
with docs as (
    select doc_id, description from bo_headers union all select doc_id, comment from pos_register),
c as (
    select doc_id, 'DocumentId' as key, doc_id::varchar as value from docs
    union all select n.doc_id, n.key, n.value from doc_notes n where n.doc_id in (select doc_id from docs)
    union all select doc_id, 'opis', description from docs),
f as (select distinct doc_id, key, value from c where key is not null and trim(coalesce(value, '')) <> ''),
r as (
    select *, row_number() over (partition by doc_id order by key <> 'DocumentId', key collate "C", value collate "C") as position
    from f)
select doc_id, position::int as position, key, value from r where position <= 12
