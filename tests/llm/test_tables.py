from reelkin.llm.tables import RECOMMENDED_SETTINGS, entry_point, read_table

((BATCH_LIMIT, RECOMMENDED),) = RECOMMENDED_SETTINGS.items()


def test_read_table_does_not_modify_session_config(spark, sample_dir):
    session = spark.newSession()
    read_table(session, sample_dir, "documents")
    assert session.conf.get(BATCH_LIMIT, None) is None


def test_entry_point_applies_recommended_settings_unless_overridden(spark, sample_dir):
    session = spark.newSession()
    job = entry_point(read_table)
    job(session, sample_dir, "documents")
    assert session.conf.get(BATCH_LIMIT) == RECOMMENDED
    session.conf.set(BATCH_LIMIT, "4096")
    job(session, sample_dir, name="documents")
    assert session.conf.get(BATCH_LIMIT) == "4096"
